from heliolog.cli import main

main()
