"""Models and reports: staging, facts and the mart, data tests and quality
reports, revenue and route reports, legacy layouts, the tip regression."""
