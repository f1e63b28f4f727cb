SELECT * EXCLUDE (edition) FROM ${edition_prices} WHERE edition = 'live'
