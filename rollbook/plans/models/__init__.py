"""Statistical estimates from the register: sampling, forecasting, clustering and record linkage."""
