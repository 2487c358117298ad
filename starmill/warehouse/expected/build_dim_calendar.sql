SELECT * FROM DimTempo
