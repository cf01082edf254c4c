"""DataFrame operators of the panel, feature, model and forecast stages."""
