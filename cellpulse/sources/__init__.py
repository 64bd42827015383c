"""Sources and sinks: cycler exports, raw tester logs, CSV and table outputs."""
