SELECT 'cancelled' AS disruption, * FROM flights_early WHERE cancelled = 1
UNION ALL
SELECT 'diverted', * FROM flights_early WHERE diverted = 1
UNION ALL
SELECT 'delayed', * FROM flights_early
WHERE carrierdelay > 0 OR weatherdelay > 0 OR nasdelay > 0 OR securitydelay > 0 OR lateaircraftdelay > 0
