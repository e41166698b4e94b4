"""Reference weather stations and their observations."""
