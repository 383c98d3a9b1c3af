-- The distinct rate rows, each with the name under which its component is compared.
SELECT *, count(*) AS repeats, coalesce(lower(trim(component, $WS)), '') AS name
FROM jurisdiction_rates
GROUP BY ALL
