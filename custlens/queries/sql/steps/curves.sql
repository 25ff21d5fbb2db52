-- The survival curves that customers are valued with: by default, just the observed one.
SELECT 'observed' AS scenario, * FROM {survival_curve}
