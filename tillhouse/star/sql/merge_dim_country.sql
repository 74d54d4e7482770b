SELECT *, false AS is_new FROM stored_countries
UNION ALL
SELECT
    (SELECT coalesce(max(country_key), 0) FROM stored_countries)
        + row_number() OVER (ORDER BY country_key),
    * EXCLUDE country_key,
    true
FROM build_dim_country
ANTI JOIN stored_countries USING (country_name)
