"""Unsupervised learning on tags and descriptions: clusters, 2D projections, nearest neighbours and topics."""
