SELECT *
FROM (SELECT raw_rows, kept_rows FROM {kept_removed_totals lines=combine_sheets})
POSITIONAL JOIN (SELECT median_revenue FROM {customer_overview lines=combine_sheets})
POSITIONAL JOIN {month1_retention lines=combine_sheets}
POSITIONAL JOIN (SELECT max(segment) AS top_segment FROM {top_segment lines=combine_sheets})
POSITIONAL JOIN {kpi_summary lines=combine_sheets}
