SELECT * FROM {rfm_segment_summary lines=read_csv_lines}
