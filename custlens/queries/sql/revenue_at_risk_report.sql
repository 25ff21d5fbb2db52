SELECT * FROM {kpi_summary}
