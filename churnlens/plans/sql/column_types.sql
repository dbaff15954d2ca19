-- Types of the numeric columns as delivered and after cleaning.
SELECT * FROM (VALUES
    ('raw', 'tenure', 'string'),
    ('raw', 'monthly_charges', 'string'),
    ('raw', 'total_charges', 'string'),
    ('clean', 'tenure', 'double'),
    ('clean', 'monthly_charges', 'decimal(12,2)'),
    ('clean', 'total_charges', 'decimal(12,2)')
) AS t(stage, column_name, data_type)
