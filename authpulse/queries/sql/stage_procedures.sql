SELECT procedure_code,
       trim(description, {unicode_spaces}) AS procedure_description,
       trim(specialty, {unicode_spaces}) AS procedure_specialty,
       high_denial AS high_denial_flag
FROM procedure_codes
