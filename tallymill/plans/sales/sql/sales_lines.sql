SELECT *, product_price::DECIMAL(38, 4) * quantity - discount AS without_tax, without_tax + tax AS with_tax
FROM ${allocate_tax}
