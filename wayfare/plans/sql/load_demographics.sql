SELECT city, CAST(median_age AS DOUBLE) AS median_age, CAST(male_population AS BIGINT) AS male_population,
    CAST(female_population AS BIGINT) AS female_population, CAST(total_population AS BIGINT) AS total_population,
    CAST(number_of_veterans AS BIGINT) AS no_of_veterans, CAST(foreign_born AS BIGINT) AS foreign_born,
    CAST(average_household_size AS DOUBLE) AS avg_household_size, state_code, race, CAST(count AS BIGINT) AS count
FROM city_demographics WHERE state_code IN (SELECT code FROM state_codes)
