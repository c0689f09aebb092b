SELECT * REPLACE (
           TRY_CAST(crsdeptime AS INTEGER) AS crsdeptime, coalesce(crsarrtime, 0) AS crsarrtime,
           coalesce(carrierdelay, 0) AS carrierdelay, coalesce(weatherdelay, 0) AS weatherdelay,
           coalesce(nasdelay, 0) AS nasdelay, coalesce(lateaircraftdelay, 0) AS lateaircraftdelay
       ),
       year(date)::INTEGER AS year, month(date)::INTEGER AS month, day(date)::INTEGER AS dayofmonth,
       TRY_CAST(crsdeptime AS INTEGER) // 100 + (crsdeptime % 100 >= 30)::INTEGER AS crsdephour
FROM flights_unified
