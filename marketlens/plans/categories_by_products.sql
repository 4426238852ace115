WITH t AS (SELECT product_category_name, min(product_category_name_english) AS english
           FROM category_translation GROUP BY product_category_name)
SELECT t.english AS category, count(*) AS products
FROM mkt_products p JOIN t ON t.product_category_name = p.product_category_name
GROUP BY t.english
ORDER BY products DESC, category
LIMIT 15
