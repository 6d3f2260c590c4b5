SELECT countryid, country FROM countries
