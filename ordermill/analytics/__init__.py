"""Order reports, each implemented as a DataFrame transformation."""
