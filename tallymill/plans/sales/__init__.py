"""Invoice sales: allocation of header discounts and taxes to lines, and totals per seller."""
