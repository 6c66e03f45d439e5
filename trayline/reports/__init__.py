"""Sales, menu, loyalty and operations reports over the star schema."""
