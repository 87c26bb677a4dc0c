-- The products, unchanged.
SELECT * FROM products
