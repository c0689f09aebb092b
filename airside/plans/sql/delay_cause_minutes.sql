SELECT uniquecarrier, year, cause, count(*) AS n_flights, sum(delay) AS minutes,
       sum(delay) / sum(sum(delay)) OVER (PARTITION BY uniquecarrier, year) AS share
FROM flagged_flights
UNPIVOT (delay FOR cause IN (carrierdelay, weatherdelay, nasdelay, securitydelay, lateaircraftdelay))
WHERE delay > 0 AND year IS NOT NULL AND uniquecarrier IS NOT NULL
GROUP BY uniquecarrier, year, cause
