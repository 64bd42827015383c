"""DataFrame operators over typed telemetry, edges, cycles and cells."""
