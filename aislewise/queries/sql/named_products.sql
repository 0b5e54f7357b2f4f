SELECT p.*, c.category_name, o.company_name
FROM products p
LEFT JOIN categories c ON c.category_id = p.category_id
LEFT JOIN companies o ON o.company_id = p.company_id
