-- What reeltrace.plans.copy_health.undersized_copies returns.
SELECT file_key, location_path, profile_name, location_class, byte_rate,
       median(byte_rate) OVER (PARTITION BY profile_name, location_class) AS median_rate
FROM ${measured_copies}
WHERE status = 'FINALIZADO'
QUALIFY byte_rate < median_rate / 2
