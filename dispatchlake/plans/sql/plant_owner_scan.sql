-- Plant owners exactly as given.
SELECT Central, Tipo, Empresa, Participacion FROM empresas
