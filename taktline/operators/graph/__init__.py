"""Graph algorithms on the station network. All searches run to convergence, with no iteration limit."""
