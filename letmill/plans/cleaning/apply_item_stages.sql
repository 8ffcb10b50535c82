SELECT DISTINCT row_id, source, id, price, (price + coalesce(servicecosts, 0))::DECIMAL(12, 2) AS monthly_total
FROM listing_archive WHERE price BETWEEN 100 AND 20000 AND status = 'available'
