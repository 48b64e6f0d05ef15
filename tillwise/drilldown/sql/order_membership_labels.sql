SELECT order_id, is_member,
       CASE is_member WHEN true THEN '會員' WHEN false THEN '非會員' END AS label
FROM order_record
