-- The customer bases that are scored separately: by default, just the present one.
SELECT NULL::DATE AS as_of_month, * FROM {customers}
