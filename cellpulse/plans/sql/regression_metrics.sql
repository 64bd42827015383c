SELECT target, count(*) AS n,
       avg(abs(actual - prediction) / greatest(abs(actual), 2.220446049250313e-16)) AS mape,
       avg(abs(actual - prediction)) AS mae,
       sqrt(avg((actual - prediction) * (actual - prediction))) AS rmse
FROM baseline GROUP BY target
