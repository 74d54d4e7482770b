SELECT
    h::INT AS time_key,
    CASE WHEN h BETWEEN 5 AND 11 THEN 'Sáng' WHEN h BETWEEN 12 AND 17 THEN 'Trưa/Chiều'
        ELSE 'Tối/Đêm' END AS time_of_day
FROM range(24) AS hours(h)
