-- The numbers of months that a model may see.
SELECT months::INT AS months FROM range(1, 8) AS numbers(months)
