-- The number and rating of the live drivers per city.
-- uses: decoded_drivers
SELECT city,
    count(*) AS driver_count,
    count(*) FILTER (active) AS active_drivers,
    count(rating) AS rated_drivers,
    avg(rating) AS avg_rating
FROM decoded_drivers
GROUP BY city
