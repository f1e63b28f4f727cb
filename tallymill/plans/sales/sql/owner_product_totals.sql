SELECT
    owner, product,
    avg(product_price) AS product_list_price,
    sum(quantity) AS total_quantity,
    sum(discount) AS total_discount,
    sum(without_tax) AS total_without_tax,
    sum(with_tax) AS total_with_tax
FROM ${sales_lines}
GROUP BY ALL
