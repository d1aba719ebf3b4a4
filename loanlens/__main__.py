from loanlens.cli import main

main()
