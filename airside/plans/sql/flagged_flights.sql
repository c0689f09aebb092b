SELECT *, year(date)::INTEGER AS year,
       coalesce(carrierdelay > 0 OR weatherdelay > 0 OR nasdelay > 0 OR securitydelay > 0 OR lateaircraftdelay > 0, false)
           AS is_delayed
FROM flights_unified
