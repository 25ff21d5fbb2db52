SELECT * EXCLUDE (segment) FROM {rfm_segments}
