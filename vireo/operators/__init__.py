"""DataFrame-to-DataFrame building blocks.

cleaning    row rules, repairs and the first rule a row breaks
dedupe      repeated keys, collapsing repeats, groups of copies
stats       grouped moments, pivots, correlations, top-n and sketches
ranking     exact-size MD5-ranked splits and samples, global positions
regression  least squares by distributed QR, predictions and error metrics
polynomial  one-variable polynomial fits, degree sweeps and factor scoring
neighbors   exact k-nearest neighbours as a widening grid equi-join
sequence    predecessors and as-of lookups within a key, segmented
"""
