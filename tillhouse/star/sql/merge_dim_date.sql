SELECT *, false AS is_new FROM stored_dates
UNION ALL
SELECT *, true FROM build_dim_date ANTI JOIN stored_dates USING (date_key)
