"""Analytical plans over the wide fact, ad-hoc SQL, and audits of the load state."""
