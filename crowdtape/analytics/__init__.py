"""Forum analytics reports, implemented as DataFrame transformations.

Inputs are observations, items or mentions as described in `crowdtape.operators`. Plain window functions are
used only on aggregates whose row count is bounded by the number of dates, scraper runs or tickers. Other
order-dependent steps use `crowdtape.operators.ordered`, which splits skewed groups.
"""
