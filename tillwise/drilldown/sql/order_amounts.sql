SELECT order_id, revenue, coalesce(revenue, 0)::DECIMAL(28, 2) AS counted_revenue FROM order_record
