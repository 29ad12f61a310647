SELECT * FROM price_reports
