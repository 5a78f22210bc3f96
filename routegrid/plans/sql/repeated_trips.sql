-- Groups of ride records equal in all 17 ride fields that occur more than once.
SELECT medallion, timezone('UTC', pickup_datetime) AS pickup_datetime, timezone('UTC', dropoff_datetime) AS dropoff_datetime,
       count(*) AS copies, count(DISTINCT source_file) AS files
FROM trips
GROUP BY medallion, hack_license, pickup_datetime, dropoff_datetime, trip_time_in_secs, trip_distance,
         pickup_longitude, pickup_latitude, dropoff_longitude, dropoff_latitude, payment_type,
         fare_amount, surcharge, mta_tax, tip_amount, tolls_amount, total_amount
HAVING count(*) > 1
