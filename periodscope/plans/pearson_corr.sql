WITH {facts}, {panel},
pts AS (SELECT CASE WHEN awards > 0 THEN ln(awards) END AS y, ln(entries) AS x FROM periods),
cp AS (SELECT x, y FROM pts WHERE x IS NOT NULL AND y IS NOT NULL)
SELECT (SELECT covar_samp(awards, entries) / nullif(stddev_samp(awards) * stddev_samp(entries), 0) FROM periods) AS corr_awards_entries,
       (SELECT covar_samp(y, x) / nullif(stddev_samp(y) * stddev_samp(x), 0) FROM cp) AS corr_log_awards_log_entries
