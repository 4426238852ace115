SELECT count(*) AS untranslated
FROM mkt_products p
WHERE p.product_category_name IS NULL
   OR p.product_category_name NOT IN (SELECT product_category_name FROM category_translation
                                      WHERE product_category_name IS NOT NULL)
