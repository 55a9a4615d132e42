"""DataFrame transformations: preparing and scoring tweets, and the reports built on them."""
