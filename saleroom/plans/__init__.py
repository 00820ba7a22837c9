"""Reports and models over the four tables, each implemented as a DataFrame transformation."""
