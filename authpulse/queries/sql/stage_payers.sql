SELECT * REPLACE (trim(payer_name, {unicode_spaces}) AS payer_name) FROM payers
