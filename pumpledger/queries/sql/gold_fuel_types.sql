SELECT DISTINCT nullif(fuel_type_code, '') AS fuel_type_code,
    nullif(fuel_type_description, '') AS fuel_type_description
FROM fuel_types
