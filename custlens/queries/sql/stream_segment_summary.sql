SELECT * FROM {rfm_segment_summary lines=current_lines}
