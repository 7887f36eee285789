"""Domain-agnostic building blocks: skew-resistant windows, quantiles and sampling."""
