-- Products carrying SKU 'SKU-0-000007'.
SELECT * FROM products WHERE sku = 'SKU-0-000007'
