SELECT try_cast(moment AS DATE) AS report_day, advisor, place, won, closable, assigned, net_rate,
       gross_rate
FROM effectiveness_by_moment
WHERE moment <> 'live' AND place IS NOT NULL
