SELECT snapshot AS snapshot_date FROM {valuation_terms}
