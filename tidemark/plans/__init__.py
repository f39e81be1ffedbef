"""The order warehouse: the orders configuration of the operators, its builds and its jobs."""
