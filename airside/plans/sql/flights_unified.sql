WITH later AS (
    SELECT * EXCLUDE (op_carrier, op_carrier_fl_num, crs_arr_time, unnamed_27),
           op_carrier AS carrier, op_carrier_fl_num AS number, TRY_CAST(trunc(crs_arr_time) AS BIGINT) AS due
    FROM flights_middle
    UNION ALL BY NAME
    SELECT * EXCLUDE (airline_code, fl_number, crs_arr_time),
           airline_code AS carrier, fl_number AS number,
           TRY_CAST(regexp_extract(crs_arr_time, '^([+-]?[0-9]+)(\.[0-9]+)?$', 1) AS BIGINT) AS due
    FROM flights_recent
)
SELECT actualelapsedtime, airtime, arrdelay, arrtime, crsarrtime, crsdeptime, crselapsedtime, cancellationcode,
       cancelled::DOUBLE AS cancelled, carrierdelay,
       CASE WHEN year BETWEEN 1 AND 9999 AND month BETWEEN 1 AND 12 AND dayofmonth BETWEEN 1 AND 31
            THEN TRY_CAST(printf('%04d-%02d-%02d', year, month, dayofmonth) AS DATE) END AS date,
       depdelay, deptime, dest, distance, diverted::DOUBLE AS diverted, TRY_CAST(flightnum AS INTEGER) AS flightnum,
       lateaircraftdelay, nasdelay, origin, securitydelay, taxiin, taxiout, uniquecarrier, weatherdelay
FROM flights_early
UNION ALL
SELECT actual_elapsed_time, air_time, arr_delay, arr_time, due, crs_dep_time, crs_elapsed_time, cancellation_code,
       cancelled, carrier_delay,
       CASE WHEN regexp_full_match(fl_date, '\d{4}-\d\d-\d\d') AND fl_date >= '0001' THEN TRY_CAST(fl_date AS DATE) END,
       dep_delay, dep_time, dest, distance, diverted, number,
       late_aircraft_delay, nas_delay, origin, security_delay, taxi_in, taxi_out, carrier, weather_delay
FROM later
