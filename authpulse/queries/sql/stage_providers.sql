SELECT provider_npi,
       trim(provider_name, {unicode_spaces}) AS provider_name,
       trim(specialty, {unicode_spaces}) AS provider_specialty,
       trim(state, {unicode_spaces}) AS provider_state,
       trim(organization, {unicode_spaces}) AS organization
FROM providers
