-- The rules of the nine variables, with infinities where there is no limit.
SELECT variable_name,
       coalesce(if(isnan(min_value), NULL, min_value), '-inf'::DOUBLE) AS low,
       coalesce(if(isnan(max_value), NULL, max_value), 'inf'::DOUBLE) AS high
FROM range_rules SEMI JOIN {variables} USING (variable_name)
