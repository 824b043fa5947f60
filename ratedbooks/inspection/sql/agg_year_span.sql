SELECT entityid, financialid, min_year, max_year FROM fiscal_year_coverage
