"""Asset and portfolio return statistics. Returns are monthly decimal fractions; nothing is annualised."""
