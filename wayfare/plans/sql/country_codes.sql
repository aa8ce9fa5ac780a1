SELECT code, country FROM country_codes
