SELECT currency, CAST(rate_to_eur AS DECIMAL(10,6)) AS rate_to_eur FROM fx_rates
