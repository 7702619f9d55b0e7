-- Now (without a cutoff), and the end of each day of the period.
SELECT 'live' AS moment, TIMESTAMP '2026-10-10' AS as_of, 'infinity'::TIMESTAMP AS cutoff
UNION ALL
SELECT closing::DATE::VARCHAR, closing, closing
FROM generate_series(TIMESTAMP '2026-09-01 23:59:59', TIMESTAMP '2026-09-29 23:59:59',
    INTERVAL 1 DAY)
    days (closing)
